"""Prepare a text corpus for training: archives, filters, deduplication, mixing and packing.

Operators read ``doc_id`` (an integer) and ``text`` unless documented otherwise. They select their
input columns first, so extra columns never cause name collisions.
"""
