"""Operators that turn raw text, web pages and chats into language-model training data."""
