"""The card issuer's data model: code lists, tables and their constraints."""
