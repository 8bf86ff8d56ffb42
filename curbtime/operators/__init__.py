"""DataFrame transformations for cleaning, features, sampling, statistics and reports."""
