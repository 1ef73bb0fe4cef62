"""Operators for preparing language-model training data from tables of texts, pages and vectors."""

from salesloom.session import ship_with_tasks

ship_with_tasks(__name__)
