"""DataFrame-in, DataFrame-out operators over trips, stations and the ride network."""
