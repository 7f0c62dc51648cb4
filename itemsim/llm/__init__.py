"""Preparing text for training language models.

Each module holds one operation on a table of documents (or pages, or
embeddings); every function takes and returns DataFrames:

- ``quality``: rule ledger, versioned policies and ablations.
- ``lines``: removal of lines that many documents share.
- ``jaccard``: near duplicates by shared word n-grams.
- ``mixing``: sampling sources to target weights.
- ``packing``: filling fixed-length sequences with tokenized documents.
- ``token_store``: compressed token ids on disk.
- ``embeddings``: near duplicates by exact vector distance.
- ``toxicity``, ``pii``, ``credentials``: scoring texts, finding personal data and secrets.
- ``conversations``: cheapest repair of damaged conversations.
- ``search``: exact ranked search over an index of signatures.
- ``urls``: exact list membership of web addresses.

``queries`` applies them to the tables of a folder.
"""
