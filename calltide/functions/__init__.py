"""Row-level building blocks: SQL expressions, business rules and text splitting."""
