"""Preparing text corpora for language-model training: filters, duplicate removal, sharding, packing
and token files.  Nothing else in the library depends on this subpackage."""
