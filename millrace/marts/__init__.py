"""Data models built on the serving tables: three staging views and two marts."""
