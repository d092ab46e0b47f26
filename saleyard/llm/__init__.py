"""Text corpus preprocessing for LLM training. Not used by the rest of the package."""
