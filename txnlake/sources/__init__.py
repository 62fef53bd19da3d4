"""Readers: lake and source tables, change feeds and ranged source scans."""
