"""Application events: decoding, contract validation, the serving and history tables, and delivery audits."""
