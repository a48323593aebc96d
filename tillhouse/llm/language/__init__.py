"""Identify the language of documents and web pages from their text, markup and URL."""

from tillhouse.llm.language.clues import document_clues, page_clues
from tillhouse.llm.language.fusion import identify, keep_languages
from tillhouse.llm.language.text_model import UNDETERMINED, TextModel, fit_text_model

__all__ = [
    "UNDETERMINED",
    "TextModel",
    "document_clues",
    "fit_text_model",
    "identify",
    "keep_languages",
    "page_clues",
]
