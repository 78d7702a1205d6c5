"""Readers: parquet tables, text folders, one day of a yyyy/MM/dd log tree, JSON Lines, delimited text."""

from logloom.sources.tables import read_table
from logloom.sources.text import day_folder, folder_day, read_day_folder, read_text_lines, in_day_folder

__all__ = ["read_table", "day_folder", "folder_day", "read_day_folder", "read_text_lines", "in_day_folder"]
