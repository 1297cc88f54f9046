"""Readers for registrar tables, LMS listings and the files exchanged between the two systems."""
