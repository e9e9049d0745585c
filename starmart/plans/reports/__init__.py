"""Reports on the stored mart."""
