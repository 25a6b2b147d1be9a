"""Jobs that incrementally update outputs as new files arrive."""
