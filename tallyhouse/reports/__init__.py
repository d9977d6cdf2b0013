"""Dashboard reports built on the published star schema and the silver layer."""
