"""DataFrame transformations: the sync's business logic and the generic helpers it is built on."""
