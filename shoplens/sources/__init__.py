"""Readers that turn raw tables and files into typed rows, and the sinks."""
