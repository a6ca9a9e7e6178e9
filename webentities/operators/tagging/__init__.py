"""Sequence labelling: tokenisers, taggers, and tagger training and evaluation."""
