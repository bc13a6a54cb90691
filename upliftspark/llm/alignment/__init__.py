"""Token alignment between two tokenizers.

Alignment is needed for distillation or embedding transfer between different vocabularies.
``encoding`` tokenizes texts with both tokenizers, ``fragments`` splits the two token sequences into
groups covering the same bytes, and ``links`` counts ID co-occurrences within groups over a corpus.
"""
