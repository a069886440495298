"""Writers: files, search-index documents and bulk requests, message payloads."""
