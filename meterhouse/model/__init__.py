"""The fleet data model: parsing rules for staged data and the relationships between readings, devices and homes."""
