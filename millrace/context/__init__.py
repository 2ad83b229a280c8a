"""The context index: workspace files, chunked, embedded and searched by similarity."""
