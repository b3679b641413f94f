"""Operators that turn a raw text corpus into training data. Not needed by the rest of tapefit."""
