"""Data processing for the assistant: SQL validation and execution, and batch question answering."""
