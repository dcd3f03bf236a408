"""DataFrame transformations, independent of storage paths. `musterbook.plans` composes them into jobs."""
