"""Operators that turn raw documents and web pages into training data for language models."""
