"""Operators that turn a raw text corpus into language-model training data.

Each operator is a module of its own; ``queries`` holds the jobs that apply
them to whole tables. Python code here runs in tasks as ordinary imports, so
executors need the package (``--py-files`` on a cluster).
"""
