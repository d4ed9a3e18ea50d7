"""Repeated lines against a plain comparison of every line with all earlier ones."""

import random

from pedalflow.llm import line_dedup


def _apart(a: list, b: list) -> bool:
    """Whether one word changed, added or left out makes the lines equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _repeated(lines: list) -> list:
    """Whether an earlier line, each in a document of its own, says the same."""
    words = [line.split(" ") for line in lines]
    near = lambda a, b: a == b or min(len(a), len(b)) >= line_dedup.EDIT_WORDS and _apart(a, b)
    return [any(near(words[i], words[j]) for j in range(i)) for i in range(len(lines))]


def _found(spark, lines: list) -> list:
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    verdicts = {r.doc_id: r.dropped for r in line_dedup.line_verdicts(docs).collect()}
    return [verdicts[i] == [0] for i in range(len(lines))]


def test_lines_with_the_same_neighbours_in_another_order(spark):
    first = "we sell the red and the blue and the green bikes in town"
    second = "we sell the blue and the red and the green bikes in town"
    assert _found(spark, [first, second, second.replace("town", "london")]) == [False, False, True]


def test_lines_of_a_small_vocabulary(spark):
    rng, lines = random.Random(4), []
    for _ in range(160):
        line = rng.choices(["a", "b", "c", "the"], k=rng.randint(9, 14))
        lines.append(" ".join(line))
        for _ in range(rng.randint(0, 3)):
            edited, at = list(line), rng.randrange(len(line))
            edited[at : at + 1] = rng.choice([[], ["x"], [line[at], "b"], [line[at]]])
            if rng.random() < 0.3:
                rng.shuffle(edited)
            lines.append(" ".join(edited))
    rng.shuffle(lines)
    expected = _repeated(lines)
    assert _found(spark, lines) == expected
    assert 50 < sum(expected) < len(lines) - 50
