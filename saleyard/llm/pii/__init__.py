"""Finding and redacting personal data, with nothing but SQL expressions on the documents."""
