"""End-to-end jobs composed from the source, operator and storage layers."""
