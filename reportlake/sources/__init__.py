"""Readers and writers for workbooks, delimited text and folders of input tables."""
