"""Building training corpora for language models: filters, de-duplication, mixing and token files.

Each module holds one operator on a DataFrame of documents (``doc_id, text, lang, source``)
or raw pages; :mod:`reviewlake.llm.jobs` applies them to whole tables.
"""
