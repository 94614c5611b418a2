"""Operators and a pipeline that turn raw documents into language-model training data."""
