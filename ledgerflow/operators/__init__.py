"""DataFrame-to-DataFrame transforms; compose them with ``DataFrame.transform``."""
