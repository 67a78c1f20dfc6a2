"""DataFrame transformations. Join keys are always scoped to a tenant."""
