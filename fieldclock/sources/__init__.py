"""I/O for platform tables, incoming files, persisted results and temporary storage."""
