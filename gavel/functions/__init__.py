"""Column expressions shared by the jobs; all are built-in Spark functions."""

from gavel.functions.columns import *
