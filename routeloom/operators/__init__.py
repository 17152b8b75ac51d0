"""DataFrame transformations for cleaning, merging, auditing and reporting."""
