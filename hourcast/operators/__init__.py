"""DataFrame-to-DataFrame building blocks; each composes with ``df.transform``."""
