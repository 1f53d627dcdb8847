"""Writers for named files, tenant exports and report documents."""
