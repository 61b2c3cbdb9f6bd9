"""Text and vector jobs for building training corpora.

Each module holds one operator with its own general interface, and next to it
the ready-made job over the corpus tables. ``corpus_pipeline.py`` at the repository top
chains some of them into a cleaning pipeline.
"""
