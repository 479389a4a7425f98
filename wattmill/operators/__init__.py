"""DataFrame-to-DataFrame transformations with no storage I/O."""
