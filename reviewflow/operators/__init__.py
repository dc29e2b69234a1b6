"""DataFrame -> DataFrame operators; they compose with ``DataFrame.transform``."""
