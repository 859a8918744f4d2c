"""Fault-tolerant writes to plain files, so that a job can be interrupted at any point and safely rerun."""
