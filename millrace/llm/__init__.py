"""Text preparation for language model training: filtering, deduplication, token counts, chat windows and mixing."""
