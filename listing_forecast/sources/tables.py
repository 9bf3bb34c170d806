"""Locations of the named tables inside a data folder."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (stored as ``<name>.parquet``) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
