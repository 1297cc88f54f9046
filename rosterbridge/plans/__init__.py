"""Provisioning rules, expressed as DataFrame transformations.

Each plan processes all terms in its input, and ``rosterbridge.campus`` composes the plans. Plans
never publish output, but they materialise reused intermediate results to shared storage.
"""
