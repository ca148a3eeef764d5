import importlib
import pkgutil

import textlens


def test_every_module_can_be_imported():
    names = {
        module.name for module in pkgutil.walk_packages(textlens.__path__, "textlens.")
    }
    for name in sorted(names - {"textlens.__main__"}):
        importlib.import_module(name)
