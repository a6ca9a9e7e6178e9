"""Extract HTTP messages, HTML pages and article text from archive records."""
