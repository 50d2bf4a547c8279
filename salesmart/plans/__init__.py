"""End-to-end jobs (load, segmentation, export) and the named queries built from them."""
