"""Column expressions shared by every job (all built-in, JVM-side)."""

from txnlake.functions.columns import *
