"""DataFrame transformations. They read no tables themselves and can be chained with `transform`."""
