"""Reading and writing tables and landed feed payloads."""
