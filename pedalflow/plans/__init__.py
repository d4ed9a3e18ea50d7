"""End-to-end plans: station load, ride load, nightly refresh, network report."""
