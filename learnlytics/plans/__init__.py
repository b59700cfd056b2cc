"""Runnable jobs: each reads a folder of raw inputs (``<source_dir>/<table>.parquet``), composes the
operators and returns a DataFrame. Jobs that write warehouse tables take a ``warehouse`` folder,
defaulting to a fresh folder under the session's shared checkpoint root."""
