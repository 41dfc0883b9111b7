"""Tax revenue jobs based on the tax offices' semiannual workbooks."""
