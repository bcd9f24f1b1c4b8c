"""DataFrame transforms of the listing domain, for use with ``DataFrame.transform``."""
