"""Convert reply trees into training conversations."""

from tillhouse.llm.chat.digests import conversation_digests
from tillhouse.llm.chat.paths import Paths, best_paths
from tillhouse.llm.chat.reply_trees import ReplyTrees, thread_by_parent, thread_by_turn
from tillhouse.llm.chat.template import format_paths, parse_turns, trained_texts

__all__ = [
    "Paths",
    "ReplyTrees",
    "best_paths",
    "conversation_digests",
    "format_paths",
    "parse_turns",
    "thread_by_parent",
    "thread_by_turn",
    "trained_texts",
]
