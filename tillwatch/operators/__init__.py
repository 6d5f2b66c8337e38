"""DataFrame transformations. They take no storage paths and write nothing except checkpoints."""
