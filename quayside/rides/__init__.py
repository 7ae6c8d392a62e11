"""City taxi rides: load wide monthly exports into a star schema and report on them."""
