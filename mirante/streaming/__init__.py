"""Structured Streaming jobs that process Parquet files as they arrive in an inbox directory.

Each job stores its checkpoint and output together in one folder under ``output_dir``, so a rerun resumes
where it stopped. No job uses a watermark: corrections arrive years late and must still be counted.
"""
