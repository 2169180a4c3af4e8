"""Text embedding models. Every job takes one as an argument; subclass ``BatchModel`` to add a custom model."""

from vecmill.models.base import BatchModel, Encoder, TextModel
from vecmill.models.hashing import HashingModel
from vecmill.models.hosted import HostedModel
from vecmill.models.word_weights import WordWeightsModel

__all__ = [
    "BatchModel",
    "Encoder",
    "HashingModel",
    "HostedModel",
    "TextModel",
    "WordWeightsModel",
]
