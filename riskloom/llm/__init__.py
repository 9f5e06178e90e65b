"""Training-data preparation: filtering, deduplication, decontamination, packing and archives.

Each module holds one operator over a DataFrame of documents, pages or chat records;
``queries`` applies them with production parameters to a folder of tables.
"""
