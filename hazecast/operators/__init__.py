"""DataFrame-to-DataFrame transformations. Nothing in this package reads or writes tables."""
