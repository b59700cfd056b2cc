"""Where the tests find stored tables, and how they compare rows."""

import os


def data_dir(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def rows(df, *order):
    """Collected rows as tuples, sorted for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
