"""End-to-end jobs. Each public function takes a session and the folder that
holds the input tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
