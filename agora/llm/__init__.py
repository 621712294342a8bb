"""Preparing text for training language models: one module per operator.

``toxicity`` and ``quality`` score documents, ``repetition`` measures repeated
text, ``jaccard`` groups near duplicates, ``contamination`` finds benchmark
passages, ``licenses`` finds licence notices, ``chat`` formats reply trees,
``html`` extracts the main text of web pages, ``token_files`` stores token ids
compactly and ``packing`` fills training sequences.
"""
